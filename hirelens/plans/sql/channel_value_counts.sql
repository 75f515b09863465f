SELECT source_channel AS value, count(*) AS n FROM candidates GROUP BY source_channel
