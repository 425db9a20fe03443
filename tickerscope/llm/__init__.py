"""Operations of a training-data pipeline over large document corpora."""
