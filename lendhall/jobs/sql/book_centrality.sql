WITH RECURSIVE pairs AS (
    SELECT DISTINCT {'is_book': false, 'id': reader_id} AS reader,
        {'is_book': true, 'id': book_id} AS book
    FROM borrowings SEMI JOIN books USING (book_id) SEMI JOIN readers USING (reader_id)
),
arcs(node, neighbour) AS (FROM pairs UNION ALL SELECT book, reader FROM pairs),
scores(step, node, degree, nodes, score) AS (
    SELECT 0, node, count(*), count(*) OVER (), 1 / count(*) OVER () FROM arcs GROUP BY node
    UNION ALL
    SELECT step + 1, neighbour, count(*), nodes, 0.15::DOUBLE / nodes + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (node)
    WHERE step < 20
    GROUP BY step, neighbour, nodes
)
SELECT node.id AS book_id, degree AS readers, score FROM scores WHERE step = 20 AND node.is_book
