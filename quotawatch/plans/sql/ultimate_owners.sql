SELECT company_id, group_id, depth, reaches_ring FROM owner_groups
