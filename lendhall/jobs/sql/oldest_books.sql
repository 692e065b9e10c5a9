WITH $debuts
SELECT * FROM debuts
