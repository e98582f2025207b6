"""Operators that prepare a text corpus for training language models.

| Module | Operator |
|---|---|
| `warc` | Write web pages as WARC archives, and read archives with their segments reassembled |
| `language_id` | Train and apply a language identification model |
| `line_dedup` | Remove exact and near-duplicate lines, keeping the first occurrence |
| `jaccard_join` | Cluster near-duplicate documents by Jaccard similarity of word shingles |
| `passage_dedup` | Remove long passages that occur more than once |
| `embedding_dedup` | Cluster near-duplicate vectors by cosine similarity |
| `nearest_neighbours` | Index vectors and run nearest-neighbour search |
| `piece_coding` | Encode texts as SentencePiece ids, and decode them |
| `packing` | Tokenize documents and pack them into fixed-length sequences |
| `sharding` | Assign records to equal-sized shards, and rebalance existing shards |

`queries` applies each operator to a data directory. Nothing else in the library depends on this package.
"""
