"""DataFrame-to-DataFrame operators, one chain or many at a time.

Every operator keys contracts by ``(blockchain, address)``, so results for
both chains come out of one pass and no operator loops over chains.
"""
