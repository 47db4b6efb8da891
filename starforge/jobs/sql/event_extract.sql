-- Event rows naming an artist, eleven text columns.
SELECT artist, firstName, gender, itemInSession, lastName, length, level, location, sessionId, song, userId FROM event_csv WHERE artist <> ''
