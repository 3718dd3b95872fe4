SELECT *
FROM case_neighbours
