SELECT * FROM fact_task WHERE generic_type = 'DSR'
