"""Operations of a training-data pipeline: cleaning, coding and searching text at corpus scale.

Operators take DataFrames and paths and read only the columns they name, so any
further columns of the input are ignored. NULL text counts as empty text unless
an operator's docstring says otherwise.
"""
