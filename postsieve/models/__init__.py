"""TF-IDF feature extraction and classifiers for training and serving."""
