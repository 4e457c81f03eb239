CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') <> '' THEN string_split(rtrim(text, ' '), ' ') ELSE [] END
