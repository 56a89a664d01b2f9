-- The stored records of the ten features.
SELECT * FROM stored_records WHERE sensor IN (SELECT feature FROM feature_names)
