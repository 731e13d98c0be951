"""Models trained on pickup histories: lateness prediction and risk factors, demand forecasting and segmentation."""
