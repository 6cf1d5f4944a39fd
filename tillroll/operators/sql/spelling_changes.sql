SELECT * FROM ${standard_spellings} WHERE spelling IS DISTINCT FROM standard_spelling
