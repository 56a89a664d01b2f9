-- The uploads with a usable header.
SELECT *
FROM (
    SELECT file_id, turbine_id,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda line: line <> '') AS lines,
        string_split(lines[1], ',') AS raw_names,
        list_transform(raw_names, lambda name:
            lower(replace(regexp_replace(name, '[.:]', '', 'g'), ' ', '_'))) AS sensors
    FROM scada_files
)
WHERE raw_names[1] = 'DateTime' AND list_unique(sensors) = len(sensors)
