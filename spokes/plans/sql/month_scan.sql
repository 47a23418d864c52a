SELECT * FROM raw_trips WHERE source_month IN ('202501', '202502', '202503')
