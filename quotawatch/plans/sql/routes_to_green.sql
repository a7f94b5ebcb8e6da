SELECT company_id, band,
       ((deficit + 9999) // 10000)::BIGINT AS replacements,
       if(green_bp < 10000, (deficit + 9999 - green_bp) // (10000 - green_bp), NULL)::BIGINT
           AS added_hires,
       if(exits < total AND exits <= total - saudi, exits, NULL)::BIGINT AS expat_exits
FROM (SELECT *, green_bp * total - 10000 * saudi AS deficit,
             (deficit + green_bp - 1) // green_bp AS exits
      FROM report_month WHERE band_rank > 3)
