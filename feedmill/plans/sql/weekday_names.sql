SELECT row_id, weekday_no,
    (CASE lang
        WHEN 'fr' THEN ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche']
        WHEN 'de'
            THEN ['Montag', 'Dienstag', 'Mittwoch', 'Donnerstag', 'Freitag', 'Samstag', 'Sonntag']
        WHEN 'es' THEN ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo']
        ELSE ['Monday', 'Tuesday', 'Wednesday', 'Thursday', 'Friday', 'Saturday', 'Sunday']
    END)[CASE WHEN weekday_no BETWEEN 0 AND 6 THEN weekday_no + 1 END] AS weekday_name
FROM clean_hours LEFT JOIN markets USING (market_id)
