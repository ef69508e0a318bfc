-- Scores the rows of `ranges`, which hold the factors beside their bounds.
SELECT COLUMNS(lambda name: NOT regexp_matches(name, '^(min|max)_')),
       if(max_avg_sole_source = min_avg_sole_source, 50,
          (avg_sole_source - min_avg_sole_source)
          / (max_avg_sole_source - min_avg_sole_source) * 100) AS avg_sole_source_scaled,
       if(max_avg_geo_risk = min_avg_geo_risk, 50,
          (avg_geo_risk - min_avg_geo_risk)
          / (max_avg_geo_risk - min_avg_geo_risk) * 100) AS avg_geo_risk_scaled,
       if(max_avg_lead_time = min_avg_lead_time, 50,
          (avg_lead_time - min_avg_lead_time)
          / (max_avg_lead_time - min_avg_lead_time) * 100) AS avg_lead_time_scaled,
       if(max_avg_on_time = min_avg_on_time, 50,
          100 - (avg_on_time - min_avg_on_time)
          / (max_avg_on_time - min_avg_on_time) * 100) AS avg_on_time_scaled,
       if(max_avg_quality_reject = min_avg_quality_reject, 50,
          (avg_quality_reject - min_avg_quality_reject)
          / (max_avg_quality_reject - min_avg_quality_reject) * 100) AS avg_quality_reject_scaled,
       if(max_avg_audit_days = min_avg_audit_days, 50,
          (avg_audit_days - min_avg_audit_days)
          / (max_avg_audit_days - min_avg_audit_days) * 100) AS avg_audit_days_scaled,
       if(max_total_disruptions = min_total_disruptions, 50,
          (total_disruptions - min_total_disruptions)
          / (max_total_disruptions - min_total_disruptions) * 100) AS total_disruptions_scaled,
       avg_sole_source_scaled * 30 / 100 AS score_sole_source,
       avg_geo_risk_scaled * 20 / 100 AS score_geo,
       avg_lead_time_scaled * 15 / 100 AS score_lead_time,
       avg_on_time_scaled * 15 / 100 AS score_delivery,
       avg_quality_reject_scaled * 10 / 100 AS score_quality,
       avg_audit_days_scaled * 5 / 100 AS score_audit,
       total_disruptions_scaled * 5 / 100 AS score_disruptions,
       score_sole_source + score_geo + score_lead_time + score_delivery
           + score_quality + score_audit + score_disruptions AS unrounded_score,
       round_even(unrounded_score * 100, 0) / 100 AS composite_score,
       {tier_of composite_score} AS risk_tier,
       DATE '2026-01-01' AS scored_on
FROM ranges
