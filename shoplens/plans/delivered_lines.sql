SELECT * FROM dlines
