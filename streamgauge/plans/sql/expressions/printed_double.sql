lambda x: CASE
    WHEN isnan(x) THEN 'NaN'
    WHEN isinf(x) THEN if(x > 0, 'Infinity', '-Infinity')
    WHEN x = 0 OR (abs(x) >= 1e-3 AND abs(x) < 1e7) THEN x::VARCHAR
    ELSE regexp_replace(
        list_filter(list_transform(range(1, 17), lambda d: printf('%.' || d || 'E', x)), lambda s: s::DOUBLE = x)[1],
        'E\+?(-?)0*', 'E\1')
END
