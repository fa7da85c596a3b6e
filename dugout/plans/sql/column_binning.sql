-- Right-closed temperature bins with breaks 50, 60, 70, 80, 90.
SELECT game_id, temp_park_ct,
       CASE WHEN temp_park_ct IS NULL THEN NULL
            WHEN temp_park_ct <= 50 THEN 0 WHEN temp_park_ct <= 60 THEN 1 WHEN temp_park_ct <= 70 THEN 2
            WHEN temp_park_ct <= 80 THEN 3 WHEN temp_park_ct <= 90 THEN 4 ELSE 5 END AS temp_bin,
       CASE WHEN temp_park_ct IS NULL THEN NULL
            WHEN temp_park_ct <= 50 THEN 'cold' WHEN temp_park_ct <= 60 THEN 'cool' WHEN temp_park_ct <= 70 THEN 'mild'
            WHEN temp_park_ct <= 80 THEN 'warm' WHEN temp_park_ct <= 90 THEN 'hot' ELSE 'very hot' END AS temp_label
FROM games
