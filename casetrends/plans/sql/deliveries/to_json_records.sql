SELECT to_json(status)::VARCHAR AS record FROM raw_status_over_time status
