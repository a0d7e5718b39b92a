SELECT
    model_id, slot, feature_name,
    unnest(['weight', 'gain', 'cover', 'total_gain', 'total_cover']) AS kind,
    unnest([
        count(*), coalesce(avg(gain), 0), avg(cover), count(*) * coalesce(avg(gain), 0), sum(cover)
    ]) AS score
FROM model_nodes JOIN model_features USING (model_id, slot)
GROUP BY model_id, slot, feature_name
