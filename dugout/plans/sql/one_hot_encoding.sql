-- One indicator per exact sky code 0-5 plus one for any other non-null text.
SELECT game_id,
       CAST(COALESCE(sky_park_cd = '0', false) AS INTEGER) AS sky_0,
       CAST(COALESCE(sky_park_cd = '1', false) AS INTEGER) AS sky_1,
       CAST(COALESCE(sky_park_cd = '2', false) AS INTEGER) AS sky_2,
       CAST(COALESCE(sky_park_cd = '3', false) AS INTEGER) AS sky_3,
       CAST(COALESCE(sky_park_cd = '4', false) AS INTEGER) AS sky_4,
       CAST(COALESCE(sky_park_cd = '5', false) AS INTEGER) AS sky_5,
       CAST(COALESCE(sky_park_cd NOT IN ('0', '1', '2', '3', '4', '5'), false) AS INTEGER) AS sky_other
FROM games
