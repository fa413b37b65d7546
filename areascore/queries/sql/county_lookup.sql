SELECT lan_kod AS municipality_id, lan_namn AS region_lan, source_lan_namn AS municipality FROM county_keys
