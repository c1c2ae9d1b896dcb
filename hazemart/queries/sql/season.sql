-- Expression: the season of a time.
['Hiver', 'Printemps', 'Ete', 'Automne'][month(@x) % 12 // 3 + 1]
