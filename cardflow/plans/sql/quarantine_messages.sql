SELECT seq, received_at, payload, reason FROM {parsed_messages} WHERE reason IS NOT NULL
