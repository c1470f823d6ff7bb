SELECT DISTINCT primary_id AS id1, unnest(members) AS id2 FROM subzone_families WHERE kept
