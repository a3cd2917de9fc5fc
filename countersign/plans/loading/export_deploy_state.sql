SELECT * EXCLUDE (requested_version, version_logs, past_requests) FROM deploy_targets
