-- Z-score, min-max, range and sd scalings of three features over the whole frame.
WITH m AS (SELECT * FROM {{model_frame}} AS x),
s AS (SELECT AVG(woba10) AS m_woba10, STDDEV_SAMP(woba10) AS sd_woba10, MIN(woba10) AS lo_woba10, MAX(woba10) AS hi_woba10, AVG(iso10) AS m_iso10, STDDEV_SAMP(iso10) AS sd_iso10, MIN(iso10) AS lo_iso10, MAX(iso10) AS hi_iso10, AVG(temp_park_ct) AS m_temp_park_ct, STDDEV_SAMP(temp_park_ct) AS sd_temp_park_ct, MIN(temp_park_ct) AS lo_temp_park_ct, MAX(temp_park_ct) AS hi_temp_park_ct FROM m)
SELECT m.bat_id, m.game_id,
       (m.woba10 - s.m_woba10) / NULLIF(s.sd_woba10, 0) AS woba10_zscore,
       (m.woba10 - s.lo_woba10) / NULLIF(CAST(s.hi_woba10 - s.lo_woba10 AS DOUBLE), 0) AS woba10_minmax,
       m.woba10 / NULLIF(CAST(s.hi_woba10 - s.lo_woba10 AS DOUBLE), 0) AS woba10_range,
       m.woba10 / NULLIF(s.sd_woba10, 0) AS woba10_std,
       (m.iso10 - s.m_iso10) / NULLIF(s.sd_iso10, 0) AS iso10_zscore,
       (m.iso10 - s.lo_iso10) / NULLIF(CAST(s.hi_iso10 - s.lo_iso10 AS DOUBLE), 0) AS iso10_minmax,
       m.iso10 / NULLIF(CAST(s.hi_iso10 - s.lo_iso10 AS DOUBLE), 0) AS iso10_range,
       m.iso10 / NULLIF(s.sd_iso10, 0) AS iso10_std,
       (m.temp_park_ct - s.m_temp_park_ct) / NULLIF(s.sd_temp_park_ct, 0) AS temp_park_ct_zscore,
       (m.temp_park_ct - s.lo_temp_park_ct) / NULLIF(CAST(s.hi_temp_park_ct - s.lo_temp_park_ct AS DOUBLE), 0) AS temp_park_ct_minmax,
       m.temp_park_ct / NULLIF(CAST(s.hi_temp_park_ct - s.lo_temp_park_ct AS DOUBLE), 0) AS temp_park_ct_range,
       m.temp_park_ct / NULLIF(s.sd_temp_park_ct, 0) AS temp_park_ct_std
FROM m CROSS JOIN s
