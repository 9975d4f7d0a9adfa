"""Table builders of the warehouse: cleansed (silver) tables, dimensions,
facts, KPIs, reports and data-quality checks, plus the layer pipeline."""
