SELECT * EXCLUDE (payload, object, reason) FROM {parsed_messages} WHERE reason IS NULL
