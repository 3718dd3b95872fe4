SELECT *
FROM draft_charts
