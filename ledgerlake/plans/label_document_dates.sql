WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY write_date DESC) AS rn FROM moves
    ) WHERE rn = 1
),
lines AS (SELECT DISTINCT ON (line_id) * FROM move_lines),
posted AS (
    SELECT l.*, d.name AS move_name, d.journal_id AS doc_journal_id
    FROM lines l JOIN docs d ON l.move_id = d.move_id
    WHERE d.state = 'posted'
)
SELECT move_id,
       strftime(date, '%d/%m/%Y') AS date_text,
       ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(date)] AS month_name,
       ['Lunes', 'Martes', 'Miércoles', 'Jueves', 'Viernes', 'Sábado', 'Domingo'][isodow(date)] || ' ' || day(date) || ' de ' || ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(date)] || ' del ' || year(date) AS long_text,
       'Guatemala, ' || day(date) || ' de ' || ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre', 'Octubre', 'Noviembre', 'Diciembre'][month(date)] || ' de ' || year(date) AS heading
FROM docs
