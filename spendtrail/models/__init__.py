"""Models fitted on the cleaned feeds: forecasting, propensity, click-through rate and segmentation."""
