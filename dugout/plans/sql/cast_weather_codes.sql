-- Weather codes as integers; text that is not a whole decimal integer gives NULL.
SELECT game_id,
       CASE WHEN regexp_full_match(regexp_replace(wind_direction_park_cd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(wind_direction_park_cd, '^\s+|\s+$', '', 'g') AS INTEGER) END AS wind_direction_cd,
       CASE WHEN regexp_full_match(regexp_replace(precip_park_cd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(precip_park_cd, '^\s+|\s+$', '', 'g') AS INTEGER) END AS precip_cd,
       CASE WHEN regexp_full_match(regexp_replace(sky_park_cd, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
            THEN TRY_CAST(regexp_replace(sky_park_cd, '^\s+|\s+$', '', 'g') AS INTEGER) END AS sky_cd
FROM games
