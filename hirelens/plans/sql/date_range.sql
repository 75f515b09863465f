SELECT min(date_sourced) AS date_min, max(date_sourced) AS date_max,
       strftime(min(date_sourced), '%b %Y') || ' – ' || strftime(max(date_sourced), '%b %Y') AS label
FROM candidates
