"""SentencePiece encoding and decoding (Kudo and Richardson, 2018), in vectorised merge passes.

`model` reads a model file, `merging` applies its byte-pair merges to many words at once, and
`codec` is the job that turns documents into ids and ids back into texts.
"""
