-- Distinct circuit and altitude pairs of the training table.
SELECT DISTINCT circuit, altitude FROM lap_features
