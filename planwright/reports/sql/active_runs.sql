SELECT * FROM run_log WHERE pillar IS NOT NULL AND status = 'running'
