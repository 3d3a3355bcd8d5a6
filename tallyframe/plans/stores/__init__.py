"""Product mix and break-even analysis for planned grocery stores."""
