"""Operators for preparing language-model training data at corpus scale.

Each module holds one operator as a DataFrame function with its own general
interface; ``jobs`` applies them to the stored tables.  Nothing outside this
package imports it.
"""
