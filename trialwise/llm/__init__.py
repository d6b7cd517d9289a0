"""Operations of a training-data pipeline over text documents, web pages and
embeddings.  Nothing else in the library depends on this package."""
