SELECT * FROM nested_documents
