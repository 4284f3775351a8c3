"""Models trained on contract history.

A fitted model is a DataFrame whose size may grow with the number of markets, suppliers or words.
It is stored like any other table and applied with a join.
"""
