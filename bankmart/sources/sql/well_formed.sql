regexp_full_match(line_text, '([^",]*|"([^"]|"")*")(,([^",]*|"([^"]|"")*")){8}')
