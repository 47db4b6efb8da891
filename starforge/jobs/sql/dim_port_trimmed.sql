-- Port rows with surrounding white space removed.
SELECT DISTINCT NULLIF(regexp_replace(port_code, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '') AS port_code, NULLIF(regexp_replace(city, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '') AS city, NULLIF(regexp_replace(state, '^[\s\p{Z}\x{1C}-\x{1F}\x{85}]+|[\s\p{Z}\x{1C}-\x{1F}\x{85}]+$', '', 'g'), '') AS state FROM port_codes
