"""Business reports, organised into one package per domain.

Report functions take DataFrames and return a DataFrame with exact decimal amounts. In each
package, `queries` runs the reports on a directory of extracts, and `sql` holds the equivalent
reference SQL that the tests compare them against.
"""
