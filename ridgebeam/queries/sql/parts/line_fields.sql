CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),)*') THEN [
    CASE WHEN raw[1] = '"' THEN replace(raw[2:-3], '""', '"') ELSE raw[:-2] END
    FOR raw IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^,"]*),')
] END
