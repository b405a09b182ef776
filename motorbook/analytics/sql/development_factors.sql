-- By what factor cumulative payments grew in each development quarter, weighted by volume.
SELECT now.development,
       if(sum(before.cumulative_paid) > 0, 1 + sum(now.paid) / sum(before.cumulative_paid), 1) AS factor
FROM paid_development_triangle now
JOIN paid_development_triangle before
  ON before.accident_quarter = now.accident_quarter AND before.development = now.development - 1
GROUP BY now.development
