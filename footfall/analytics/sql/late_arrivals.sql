SELECT try_cast(date AS DATE) - t::DATE AS days_late, count(*) AS actions,
       sum(count(*)) OVER (ORDER BY days_late) / sum(count(*)) OVER () AS arrived_share
FROM timed_actions
WHERE try_cast(date AS DATE)::VARCHAR = date AND length(date) = 10
GROUP BY days_late
