-- Each leaf as the box of feature values that reaches it: above `lows`, at most `highs`.
WITH RECURSIVE box AS (
    SELECT tree_no, node_no,
        list_resize([]::DOUBLE[], 10, '-Infinity'::DOUBLE) AS lows,
        list_resize([]::DOUBLE[], 10, 'Infinity'::DOUBLE) AS highs
    FROM forest_nodes
    WHERE node_no = 0
    UNION ALL
    SELECT tree_no, if(goes_left, left_no, right_no),
        list_transform(lows, lambda low, i:
            if(i = feature_no + 1 AND NOT goes_left, greatest(low, threshold), low)),
        list_transform(highs, lambda high, i:
            if(i = feature_no + 1 AND goes_left, least(high, threshold), high))
    FROM box
    JOIN forest_nodes USING (tree_no, node_no)
    JOIN feature_names USING (feature), (VALUES (true), (false)) AS sides (goes_left)
)
SELECT rate,
    lows[1] AS low_1, highs[1] AS high_1,
    lows[2] AS low_2, highs[2] AS high_2,
    lows[3] AS low_3, highs[3] AS high_3,
    lows[4] AS low_4, highs[4] AS high_4,
    lows[5] AS low_5, highs[5] AS high_5,
    lows[6] AS low_6, highs[6] AS high_6,
    lows[7] AS low_7, highs[7] AS high_7,
    lows[8] AS low_8, highs[8] AS high_8,
    lows[9] AS low_9, highs[9] AS high_9,
    lows[10] AS low_10, highs[10] AS high_10
FROM box JOIN rated_nodes USING (tree_no, node_no)
WHERE left_no < 0
