SELECT * FROM nested_documents WHERE year = 'RY20'
