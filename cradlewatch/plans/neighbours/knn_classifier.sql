SELECT case_id, neighbour_label AS prediction, count(*)::INTEGER AS votes
FROM case_neighbours
GROUP BY case_id, neighbour_label
QUALIFY row_number() OVER (PARTITION BY case_id ORDER BY votes DESC, prediction) = 1
