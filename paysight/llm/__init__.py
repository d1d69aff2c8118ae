"""Training-data preparation: operators over documents, pages, embeddings and conversations."""
