-- The forest's nodes with their fault rate.
SELECT *, n_fault / (n_normal + n_fault) AS rate FROM forest_nodes
