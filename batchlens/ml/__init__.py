"""Model rows, splits, random-forest regression and k-means segmentation."""
