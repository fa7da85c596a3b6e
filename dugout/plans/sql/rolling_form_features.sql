-- Counters over each batter's previous 1-10 game rows against a pitcher hand, within a season.
WITH r AS (
  SELECT f.*,
       SUM(gamehits) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollinghits_1,
       SUM(gameab) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingab_1,
       SUM(gamepa) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingpa_1,
       SUM(gamesingles) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingsingles_1,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingdoubles_1,
       SUM(gametriples) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingtriples_1,
       SUM(gamehr) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollinghr_1,
       SUM(gameubb) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingubb_1,
       SUM(gameibb) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingibb_1,
       SUM(gameballs) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingballs_1,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 1 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_1,
       SUM(gamehits) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollinghits_2,
       SUM(gameab) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingab_2,
       SUM(gamepa) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingpa_2,
       SUM(gamesingles) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingsingles_2,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingdoubles_2,
       SUM(gametriples) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingtriples_2,
       SUM(gamehr) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollinghr_2,
       SUM(gameubb) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingubb_2,
       SUM(gameibb) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingibb_2,
       SUM(gameballs) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingballs_2,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_2,
       SUM(gamehits) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollinghits_3,
       SUM(gameab) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingab_3,
       SUM(gamepa) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingpa_3,
       SUM(gamesingles) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingsingles_3,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingdoubles_3,
       SUM(gametriples) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingtriples_3,
       SUM(gamehr) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollinghr_3,
       SUM(gameubb) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingubb_3,
       SUM(gameibb) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingibb_3,
       SUM(gameballs) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingballs_3,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_3,
       SUM(gamehits) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollinghits_4,
       SUM(gameab) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingab_4,
       SUM(gamepa) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingpa_4,
       SUM(gamesingles) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingsingles_4,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingdoubles_4,
       SUM(gametriples) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingtriples_4,
       SUM(gamehr) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollinghr_4,
       SUM(gameubb) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingubb_4,
       SUM(gameibb) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingibb_4,
       SUM(gameballs) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingballs_4,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_4,
       SUM(gamehits) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollinghits_5,
       SUM(gameab) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingab_5,
       SUM(gamepa) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingpa_5,
       SUM(gamesingles) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingsingles_5,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingdoubles_5,
       SUM(gametriples) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingtriples_5,
       SUM(gamehr) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollinghr_5,
       SUM(gameubb) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingubb_5,
       SUM(gameibb) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingibb_5,
       SUM(gameballs) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingballs_5,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_5,
       SUM(gamehits) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollinghits_6,
       SUM(gameab) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingab_6,
       SUM(gamepa) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingpa_6,
       SUM(gamesingles) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingsingles_6,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingdoubles_6,
       SUM(gametriples) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingtriples_6,
       SUM(gamehr) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollinghr_6,
       SUM(gameubb) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingubb_6,
       SUM(gameibb) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingibb_6,
       SUM(gameballs) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingballs_6,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_6,
       SUM(gamehits) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollinghits_7,
       SUM(gameab) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingab_7,
       SUM(gamepa) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingpa_7,
       SUM(gamesingles) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingsingles_7,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingdoubles_7,
       SUM(gametriples) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingtriples_7,
       SUM(gamehr) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollinghr_7,
       SUM(gameubb) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingubb_7,
       SUM(gameibb) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingibb_7,
       SUM(gameballs) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingballs_7,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_7,
       SUM(gamehits) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollinghits_8,
       SUM(gameab) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingab_8,
       SUM(gamepa) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingpa_8,
       SUM(gamesingles) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingsingles_8,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingdoubles_8,
       SUM(gametriples) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingtriples_8,
       SUM(gamehr) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollinghr_8,
       SUM(gameubb) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingubb_8,
       SUM(gameibb) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingibb_8,
       SUM(gameballs) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingballs_8,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_8,
       SUM(gamehits) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollinghits_9,
       SUM(gameab) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingab_9,
       SUM(gamepa) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingpa_9,
       SUM(gamesingles) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingsingles_9,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingdoubles_9,
       SUM(gametriples) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingtriples_9,
       SUM(gamehr) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollinghr_9,
       SUM(gameubb) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingubb_9,
       SUM(gameibb) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingibb_9,
       SUM(gameballs) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingballs_9,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 9 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_9,
       SUM(gamehits) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollinghits_10,
       SUM(gameab) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingab_10,
       SUM(gamepa) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingpa_10,
       SUM(gamesingles) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingsingles_10,
       SUM(gamedoubles) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingdoubles_10,
       SUM(gametriples) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingtriples_10,
       SUM(gamehr) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollinghr_10,
       SUM(gameubb) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingubb_10,
       SUM(gameibb) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingibb_10,
       SUM(gameballs) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingballs_10,
       SUM(gameswingstrikes) OVER (w ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS rollingswingstrikes_10
  FROM {{batter_game_facts}} AS f
  WINDOW w AS (PARTITION BY bat_id, pit_hand_cd, year_id ORDER BY game_key, game_id, bat_hand_cd)
)
SELECT r.*,
       rollingdoubles_1 + rollingtriples_1 + rollinghr_1 AS eb1,
       (0.7 * (rollingubb_1 + rollingibb_1) + 0.9 * rollingsingles_1 + 1.25 * rollingdoubles_1 + 1.6 * rollingtriples_1 + 2.0 * rollinghr_1) / NULLIF(CAST(rollingpa_1 AS DOUBLE), 0) AS woba1,
       CAST(rollingdoubles_1 + rollingtriples_1 + rollinghr_1 AS DOUBLE) / NULLIF(CAST(rollingab_1 AS DOUBLE), 0) AS iso1,
       CAST(rollingswingstrikes_1 AS DOUBLE) / NULLIF(CAST(rollingballs_1 AS DOUBLE), 0) AS stbratio1,
       rollingdoubles_2 + rollingtriples_2 + rollinghr_2 AS eb2,
       (0.7 * (rollingubb_2 + rollingibb_2) + 0.9 * rollingsingles_2 + 1.25 * rollingdoubles_2 + 1.6 * rollingtriples_2 + 2.0 * rollinghr_2) / NULLIF(CAST(rollingpa_2 AS DOUBLE), 0) AS woba2,
       CAST(rollingdoubles_2 + rollingtriples_2 + rollinghr_2 AS DOUBLE) / NULLIF(CAST(rollingab_2 AS DOUBLE), 0) AS iso2,
       CAST(rollingswingstrikes_2 AS DOUBLE) / NULLIF(CAST(rollingballs_2 AS DOUBLE), 0) AS stbratio2,
       rollingdoubles_3 + rollingtriples_3 + rollinghr_3 AS eb3,
       (0.7 * (rollingubb_3 + rollingibb_3) + 0.9 * rollingsingles_3 + 1.25 * rollingdoubles_3 + 1.6 * rollingtriples_3 + 2.0 * rollinghr_3) / NULLIF(CAST(rollingpa_3 AS DOUBLE), 0) AS woba3,
       CAST(rollingdoubles_3 + rollingtriples_3 + rollinghr_3 AS DOUBLE) / NULLIF(CAST(rollingab_3 AS DOUBLE), 0) AS iso3,
       CAST(rollingswingstrikes_3 AS DOUBLE) / NULLIF(CAST(rollingballs_3 AS DOUBLE), 0) AS stbratio3,
       rollingdoubles_4 + rollingtriples_4 + rollinghr_4 AS eb4,
       (0.7 * (rollingubb_4 + rollingibb_4) + 0.9 * rollingsingles_4 + 1.25 * rollingdoubles_4 + 1.6 * rollingtriples_4 + 2.0 * rollinghr_4) / NULLIF(CAST(rollingpa_4 AS DOUBLE), 0) AS woba4,
       CAST(rollingdoubles_4 + rollingtriples_4 + rollinghr_4 AS DOUBLE) / NULLIF(CAST(rollingab_4 AS DOUBLE), 0) AS iso4,
       CAST(rollingswingstrikes_4 AS DOUBLE) / NULLIF(CAST(rollingballs_4 AS DOUBLE), 0) AS stbratio4,
       rollingdoubles_5 + rollingtriples_5 + rollinghr_5 AS eb5,
       (0.7 * (rollingubb_5 + rollingibb_5) + 0.9 * rollingsingles_5 + 1.25 * rollingdoubles_5 + 1.6 * rollingtriples_5 + 2.0 * rollinghr_5) / NULLIF(CAST(rollingpa_5 AS DOUBLE), 0) AS woba5,
       CAST(rollingdoubles_5 + rollingtriples_5 + rollinghr_5 AS DOUBLE) / NULLIF(CAST(rollingab_5 AS DOUBLE), 0) AS iso5,
       CAST(rollingswingstrikes_5 AS DOUBLE) / NULLIF(CAST(rollingballs_5 AS DOUBLE), 0) AS stbratio5,
       rollingdoubles_6 + rollingtriples_6 + rollinghr_6 AS eb6,
       (0.7 * (rollingubb_6 + rollingibb_6) + 0.9 * rollingsingles_6 + 1.25 * rollingdoubles_6 + 1.6 * rollingtriples_6 + 2.0 * rollinghr_6) / NULLIF(CAST(rollingpa_6 AS DOUBLE), 0) AS woba6,
       CAST(rollingdoubles_6 + rollingtriples_6 + rollinghr_6 AS DOUBLE) / NULLIF(CAST(rollingab_6 AS DOUBLE), 0) AS iso6,
       CAST(rollingswingstrikes_6 AS DOUBLE) / NULLIF(CAST(rollingballs_6 AS DOUBLE), 0) AS stbratio6,
       rollingdoubles_7 + rollingtriples_7 + rollinghr_7 AS eb7,
       (0.7 * (rollingubb_7 + rollingibb_7) + 0.9 * rollingsingles_7 + 1.25 * rollingdoubles_7 + 1.6 * rollingtriples_7 + 2.0 * rollinghr_7) / NULLIF(CAST(rollingpa_7 AS DOUBLE), 0) AS woba7,
       CAST(rollingdoubles_7 + rollingtriples_7 + rollinghr_7 AS DOUBLE) / NULLIF(CAST(rollingab_7 AS DOUBLE), 0) AS iso7,
       CAST(rollingswingstrikes_7 AS DOUBLE) / NULLIF(CAST(rollingballs_7 AS DOUBLE), 0) AS stbratio7,
       rollingdoubles_8 + rollingtriples_8 + rollinghr_8 AS eb8,
       (0.7 * (rollingubb_8 + rollingibb_8) + 0.9 * rollingsingles_8 + 1.25 * rollingdoubles_8 + 1.6 * rollingtriples_8 + 2.0 * rollinghr_8) / NULLIF(CAST(rollingpa_8 AS DOUBLE), 0) AS woba8,
       CAST(rollingdoubles_8 + rollingtriples_8 + rollinghr_8 AS DOUBLE) / NULLIF(CAST(rollingab_8 AS DOUBLE), 0) AS iso8,
       CAST(rollingswingstrikes_8 AS DOUBLE) / NULLIF(CAST(rollingballs_8 AS DOUBLE), 0) AS stbratio8,
       rollingdoubles_9 + rollingtriples_9 + rollinghr_9 AS eb9,
       (0.7 * (rollingubb_9 + rollingibb_9) + 0.9 * rollingsingles_9 + 1.25 * rollingdoubles_9 + 1.6 * rollingtriples_9 + 2.0 * rollinghr_9) / NULLIF(CAST(rollingpa_9 AS DOUBLE), 0) AS woba9,
       CAST(rollingdoubles_9 + rollingtriples_9 + rollinghr_9 AS DOUBLE) / NULLIF(CAST(rollingab_9 AS DOUBLE), 0) AS iso9,
       CAST(rollingswingstrikes_9 AS DOUBLE) / NULLIF(CAST(rollingballs_9 AS DOUBLE), 0) AS stbratio9,
       rollingdoubles_10 + rollingtriples_10 + rollinghr_10 AS eb10,
       (0.7 * (rollingubb_10 + rollingibb_10) + 0.9 * rollingsingles_10 + 1.25 * rollingdoubles_10 + 1.6 * rollingtriples_10 + 2.0 * rollinghr_10) / NULLIF(CAST(rollingpa_10 AS DOUBLE), 0) AS woba10,
       CAST(rollingdoubles_10 + rollingtriples_10 + rollinghr_10 AS DOUBLE) / NULLIF(CAST(rollingab_10 AS DOUBLE), 0) AS iso10,
       CAST(rollingswingstrikes_10 AS DOUBLE) / NULLIF(CAST(rollingballs_10 AS DOUBLE), 0) AS stbratio10
FROM r
