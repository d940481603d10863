SELECT raw AS raw_text, d AS parsed_date FROM dates
