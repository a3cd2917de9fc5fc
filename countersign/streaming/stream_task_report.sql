SELECT DISTINCT * FROM $task_report
