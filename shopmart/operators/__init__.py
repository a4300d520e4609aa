"""DataFrame transforms: landing, typing, the fact, marts, checks, analyses and generation.

Each function takes and returns DataFrames and triggers no action unless its docstring
says it measures something (a count proving a broadcast bound, a bounded collect).
"""
