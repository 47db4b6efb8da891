-- Port rows exactly as read.
SELECT DISTINCT port_code, city, state FROM port_codes
