SELECT * EXCLUDE (broker_time, payload, object) FROM {{decoded_messages}}
