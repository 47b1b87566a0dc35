-- What each value of each feature adds to each age band.
SELECT feature, feature_value, age_band, round(factor * weight, 3)::DECIMAL(5, 3) AS score
FROM age_weights
JOIN (
    VALUES ('device', 0.10), ('search', 0.15), ('time', 0.10), ('price', 0.15), ('category', 0.30), ('brand', 0.20)
) factors (feature, factor) USING (feature)
