SELECT company_id, band,
       ['Platinum', 'High Green', 'Green', 'Yellow'][list_position(needs, next_saudi)] AS next_band,
       (next_saudi - saudi)::BIGINT AS saudi_to_next,
       (saudi - coalesce(needs[band_rank], 0))::BIGINT AS spare_saudi,
       (10000 * saudi // nullif(floors[band_rank], 0) - total)::BIGINT AS expat_headroom
FROM (SELECT *, list_min(needs[:band_rank - 1]) AS next_saudi
      FROM (SELECT *, [(total * floor_bp + 9999) // 10000 FOR floor_bp IN floors] AS needs
            FROM (SELECT *, [4000, high_green_bp, green_bp, yellow_bp] AS floors
                  FROM report_month)))
