"""Machine learning jobs on abstracts: relevance, topics, missed hits and disease name synonyms."""
