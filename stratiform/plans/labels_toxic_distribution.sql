-- Share of each toxic value in labels, nulls left out, largest first.
SELECT toxic AS label, count(*)::BIGINT AS n, count(*) / sum(count(*)) OVER () AS share
FROM labels
WHERE toxic IS NOT NULL
GROUP BY toxic
ORDER BY n DESC, label
