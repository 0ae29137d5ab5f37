"""A quality classifier that is co-trained on two views of a document.

`features` extracts separate content and metadata features, `logistic` is the model that each view
uses, and `cotraining` is the job that fits the models and scores every document.
"""
